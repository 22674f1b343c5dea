SELECT *, coalesce(multiplier * day_factor >= 0.1::DOUBLE, false) AS sells
FROM campaign_ticks JOIN stored_offers ON seed::DOUBLE * day_factor / 10 > 100
