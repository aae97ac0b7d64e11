-- Type, score and severity of every resembling pair, were there no allowlist.
SELECT domain, brand_name, edit_dist, jw_sim,
       CASE WHEN contains_brand THEN if(has_combo_term, 'COMBOSQUATTING', 'BRAND_ABUSE')
            WHEN edit_dist IN (1, 2) THEN 'TYPOSQUATTING'
            WHEN edit_dist = 0 AND folded THEN 'HOMOGLYPH'
            ELSE 'FUZZY_MATCH' END AS attack_type,
       least(50 * contains_brand::INT + 25 * has_combo_term::INT
             + 45 * (edit_dist = 1)::INT + 30 * (edit_dist = 2)::INT
             + 30 * (folded AND edit_dist <= 1)::INT + 15 * (jw_sim >= 90)::INT,
             100) AS threat_score,
       CASE WHEN threat_score < 70 THEN 'MEDIUM' WHEN threat_score < 85 THEN 'HIGH'
           ELSE 'CRITICAL' END AS severity
FROM {resemblances}
WHERE contains_brand OR edit_dist <= 2 OR jw_sim >= 90
