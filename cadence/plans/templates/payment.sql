-- Premium payment report: settled payments whose US/Central event time lies
-- in the window. Repeated deliveries of an event count once. The instant
-- bounds on event_ts fold to constants and reach the Parquet scan.
SELECT payment_id, policyholder_id AS customer_id, paid_at, amount
FROM (
  SELECT DISTINCT payment_id, event_seq, policyholder_id, amount,
         convert_timezone(current_timezone(), 'America/Chicago', CAST(event_ts AS TIMESTAMP_NTZ)) AS paid_at
  FROM premium_payments
  WHERE lower(trim(event_type)) = 'settled'
    AND event_ts >= CAST(convert_timezone('America/Chicago', current_timezone(), '#start_time#') AS TIMESTAMP)
    AND event_ts < CAST(convert_timezone('America/Chicago', current_timezone(), '#end_exclusive#') AS TIMESTAMP)
) settled
WHERE paid_at >= '#start_time#' AND paid_at < '#end_exclusive#'
