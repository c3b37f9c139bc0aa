-- The distinct price frames with their layout and the field of each usable column.
WITH levels AS (
    SELECT DISTINCT *, [h.level0 FOR h IN headings] AS level0, [h.level1 FOR h IN headings] AS level1,
           ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] AS all_fields
    FROM price_frames
)
SELECT frame_id, ticker, fetched_at, bars,
       CASE
           WHEN coalesce(len(headings) * len(bars), 0) = 0 THEN 'empty'
           WHEN list_count(level1) = 0 THEN 'flat'
           WHEN list_has_all(level0, all_fields) AND list_contains(level1, ticker) THEN 'field_first'
           WHEN list_has_all(level1, all_fields) AND list_contains(level0, ticker) THEN 'ticker_first'
           WHEN list_has_all(level0, all_fields) THEN 'field_first_unlabelled'
           WHEN list_has_all(level1, all_fields) THEN 'ticker_first_unlabelled'
           ELSE 'unexpected'
       END AS layout,
       CASE
           WHEN layout IN ('flat', 'field_first_unlabelled') THEN level0
           WHEN layout = 'ticker_first_unlabelled' THEN level1
           WHEN layout = 'field_first' THEN [if(h.level1 = ticker, h.level0, NULL) FOR h IN headings]
           WHEN layout = 'ticker_first' THEN [if(h.level0 = ticker, h.level1, NULL) FOR h IN headings]
           ELSE []
       END AS fields
FROM levels
