SELECT * EXCLUDE (arrived_at) FROM typed_blocks WHERE chain <> 'main'
