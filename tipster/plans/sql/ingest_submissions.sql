WITH {accepted}
SELECT challenge, stage, round_date, user_id, obs_date, ticker, pred FROM accepted
