-- uses: inspected_frames
SELECT frame_id, ticker, layout,
       coalesce(array_to_string(
           [f FOR f IN ['Open', 'High', 'Low', 'Close', 'Volume'] IF NOT list_contains(fields, f)], ','
       ), '') AS missing_fields,
       missing_fields = '' AS accepted
FROM inspected_frames
