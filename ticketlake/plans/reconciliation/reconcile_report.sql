SELECT * FROM feed_reports
