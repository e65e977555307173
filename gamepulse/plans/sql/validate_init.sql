SELECT seq, key, reject_reason FROM resolved
