SELECT event_type, seq, profile_seq, reject_reason FROM checked
