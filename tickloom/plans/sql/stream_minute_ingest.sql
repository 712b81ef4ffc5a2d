SELECT * FROM session_minutes
