-- One row per kept token.
SELECT posting_id, pos, token FROM ({{ad_tokens}}) t
