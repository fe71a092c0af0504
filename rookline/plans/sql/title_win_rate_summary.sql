-- Game totals and score rate per title over complete records.
WITH silver AS ({{players_silver}}),
t AS (
  SELECT title,
    CAST(coalesce(sum(blitz_Wins) FILTER (WHERE blitz_Wins IS NOT NULL AND blitz_Losses IS NOT NULL AND blitz_Draws IS NOT NULL), 0) AS BIGINT) AS blitz_wins,
    CAST(coalesce(sum(blitz_Losses) FILTER (WHERE blitz_Wins IS NOT NULL AND blitz_Losses IS NOT NULL AND blitz_Draws IS NOT NULL), 0) AS BIGINT) AS blitz_losses,
    CAST(coalesce(sum(blitz_Draws) FILTER (WHERE blitz_Wins IS NOT NULL AND blitz_Losses IS NOT NULL AND blitz_Draws IS NOT NULL), 0) AS BIGINT) AS blitz_draws,
    CAST(coalesce(sum(rapid_Wins) FILTER (WHERE rapid_Wins IS NOT NULL AND rapid_Losses IS NOT NULL AND rapid_Draws IS NOT NULL), 0) AS BIGINT) AS rapid_wins,
    CAST(coalesce(sum(rapid_Losses) FILTER (WHERE rapid_Wins IS NOT NULL AND rapid_Losses IS NOT NULL AND rapid_Draws IS NOT NULL), 0) AS BIGINT) AS rapid_losses,
    CAST(coalesce(sum(rapid_Draws) FILTER (WHERE rapid_Wins IS NOT NULL AND rapid_Losses IS NOT NULL AND rapid_Draws IS NOT NULL), 0) AS BIGINT) AS rapid_draws
  FROM silver GROUP BY title)
SELECT title, blitz_wins, blitz_losses, blitz_draws,
       CASE WHEN blitz_wins + blitz_losses + blitz_draws = 0 THEN NULL
            ELSE (blitz_wins + 0.5 * blitz_draws) / (blitz_wins + blitz_losses + blitz_draws) END AS blitz_score,
       rapid_wins, rapid_losses, rapid_draws,
       CASE WHEN rapid_wins + rapid_losses + rapid_draws = 0 THEN NULL
            ELSE (rapid_wins + 0.5 * rapid_draws) / (rapid_wins + rapid_losses + rapid_draws) END AS rapid_score
FROM t
