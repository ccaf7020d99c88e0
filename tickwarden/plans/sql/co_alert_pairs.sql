SELECT * FROM $shared_minutes
WHERE code_a < code_b AND shared_minutes >= 2
