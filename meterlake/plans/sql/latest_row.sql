SELECT * FROM readings ORDER BY time DESC, seq DESC, site_id DESC LIMIT 1
