SELECT seq, value,
       CASE WHEN length(value) = 0 THEN value
            WHEN length(upper(substr(value, 1, 1))) = 1
                 AND substr(value, 1, 1) NOT IN
                     -- characters whose full upper case has two or more characters
                     ('ß', 'ŉ', 'ǰ', 'ΐ', 'ΰ', 'և', 'ﬀ', 'ﬁ', 'ﬂ', 'ﬃ', 'ﬄ', 'ﬅ', 'ﬆ')
            THEN upper(substr(value, 1, 1)) || substr(value, 2)
            ELSE value END AS capitalized
FROM platform_feed WHERE value IS NOT NULL
