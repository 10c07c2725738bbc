SELECT site_id, seq, time, meter, address, words[1] AS unsigned_value,
       words[1]::USMALLINT::BIT::SMALLINT::INT AS signed_value
FROM register_frames
WHERE len(words) = 1
