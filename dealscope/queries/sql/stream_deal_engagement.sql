SELECT * EXCLUDE (total_meetings, total_calls, total_emails) FROM deal_activity_summary WHERE opportunity_id IS NOT NULL
