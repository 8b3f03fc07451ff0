select claim_id, loss_ts from claims where loss_ts between '#start_time#' and '#end_time#'
