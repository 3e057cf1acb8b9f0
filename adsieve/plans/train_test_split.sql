-- posting_id, label and part of every labelled ad.
SELECT posting_id, fraudulent, part FROM ({{split_parts}}) s
