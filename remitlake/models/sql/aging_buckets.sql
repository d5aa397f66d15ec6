-- Each default bucket with its ages in days. Lines of unknown age are matched as 121 days old.
SELECT * FROM (
    VALUES
        ('0-30 days', 1, -9999999, 30),
        ('31-60 days', 2, 31, 60),
        ('61-90 days', 3, 61, 90),
        ('91-120 days', 4, 91, 120),
        ('121+ days', 5, 121, 9999999)
) bucket (aging_bucket, aging_bucket_sort, youngest, oldest)
