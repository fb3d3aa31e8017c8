SELECT * EXCLUDE (arrived_at) FROM typed_main_blocks
