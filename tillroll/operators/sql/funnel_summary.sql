-- Paying users, cart-to-checkout loss and overall conversion of the estimated funnel.
WITH f AS ({funnel_estimate}),
w AS (
  SELECT max(users) FILTER (WHERE stage = 'pay') AS pay, max(users) FILTER (WHERE stage = 'visit') AS visit,
         max(users) FILTER (WHERE stage = 'cart') AS cart, max(users) FILTER (WHERE stage = 'checkout') AS checkout
  FROM f
)
SELECT pay AS paying_users,
       round_even(100.0 * (1 - checkout / nullif(CAST(cart AS DOUBLE), 0)) * 10, 0) / 10 AS cart_to_checkout_loss_pct,
       round_even(100.0 * pay / nullif(visit, 0) * 10, 0) / 10 AS overall_conversion_pct
FROM w
