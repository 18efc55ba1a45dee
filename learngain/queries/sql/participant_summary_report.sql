-- uses: participant_profile
SELECT
    player, session, session_name,
    post.final_score AS final_score_post, pre.final_score AS final_score_pre,
    post.role_clarity AS role_clarity_post, pre.role_clarity AS role_clarity_pre,
    post.confidence AS confidence_post, pre.confidence AS confidence_pre,
    post.practical AS practical_post, pre.practical AS practical_pre,
    post.usefulness AS usefulness_post, pre.usefulness AS usefulness_pre,
    post.new_learning AS new_learning_post, pre.new_learning AS new_learning_pre,
    post.recommendation AS recommendation_post, pre.recommendation AS recommendation_pre,
    post.intended_application AS intended_application_post, pre.intended_application AS intended_application_pre,
    post.open_text AS open_text_post, pre.open_text AS open_text_pre
FROM (SELECT * FROM participant_profile WHERE timepoint = 'pre') AS pre
FULL JOIN (SELECT * FROM participant_profile WHERE timepoint = 'post') AS post USING (player, session, session_name)
