-- uses: check_price_frames
SELECT frame_id, bar_no::INT AS bar_no, ticker, fetched_at, bar.date, cells[1] AS open, cells[2] AS high,
       cells[3] AS low, cells[4] AS close, cells[5] AS adj_close, cells[6] AS volume
FROM (
    SELECT *, [
        if(len([f FOR f IN fields IF f = field]) = 1, nullif(bar.cells[list_position(fields, field)], 'NaN'), NULL)
        FOR field IN ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']
    ] AS cells
    FROM inspected_frames, unnest(bars) WITH ORDINALITY AS listed(bar, bar_no)
    WHERE frame_id IN (SELECT frame_id FROM check_price_frames WHERE accepted)
)
