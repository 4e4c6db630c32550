-- uses: calibrated_grocery_weight as grocery_weight, daily_rating
SELECT *, (SELECT b::DOUBLE FROM grocery_weight) AS bb_weight FROM daily_rating
