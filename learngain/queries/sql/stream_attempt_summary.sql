-- uses: pre_post_summary_report
SELECT * FROM pre_post_summary_report
