-- uses: timed_entries
SELECT poll_id, entry_seq, published_at, time_from FROM timed_entries WHERE input = 'entries'
