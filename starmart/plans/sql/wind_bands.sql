SELECT *
FROM (VALUES (1, 64, 82, '64-82'), (2, 83, 95, '83-95'), (3, 96, 112, '96-112'),
             (4, 113, 136, '113-136'), (5, 137, NULL, '137+')) AS bands(category, low, high, label)
