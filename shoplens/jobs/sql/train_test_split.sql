-- Seeded hash split: test when the hash fraction is below 0.25.
SELECT user_id, CASE WHEN (('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT) / 4294967296.0 < 0.25 THEN 'test' ELSE 'train' END AS split
FROM user_features_prior
