SELECT seq, platform_id, platform_name AS platform FROM resolved
