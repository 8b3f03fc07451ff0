-- Customer loss report: claims whose loss time (US/Central wall clock) lies
-- in the window, with the policy holder. Claims without a policy or holder
-- are dropped.
SELECT h.policyholder_id AS customer_id, h.full_name AS customer_name, c.claim_id,
       c.loss_ts AS loss_at, c.loss_estimate AS loss_amount
FROM claims c
JOIN policies p ON p.policy_id = c.policy_id
JOIN policyholders h ON h.policyholder_id = p.policyholder_id
WHERE c.loss_ts >= '#start_time#' AND c.loss_ts < '#end_exclusive#'
