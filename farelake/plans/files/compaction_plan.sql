SELECT folder, out_no, action, first_source, second_source, planned_bytes
FROM $compaction_outputs
WHERE listing = 'lake'
