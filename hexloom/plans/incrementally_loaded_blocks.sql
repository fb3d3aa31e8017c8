SELECT * EXCLUDE (arrived_at) FROM typed_main_blocks
WHERE arrived_at < TIMESTAMP '2024-02-12'
   OR block_number > (SELECT max(block_number) FROM typed_main_blocks WHERE arrived_at < TIMESTAMP '2024-02-12')
