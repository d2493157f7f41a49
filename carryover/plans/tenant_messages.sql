-- Messages of organisation 1, all columns, repeats kept.
SELECT * FROM messages WHERE organization_id = 1
