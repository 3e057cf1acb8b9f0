-- Every match of the six tag patterns.
SELECT posting_id, pattern, start_pos, phrase FROM ({{phrase_matches}}) m
