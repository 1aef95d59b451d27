SELECT usr, active_at, (active_at AT TIME ZONE 'UTC')::DATE AS day
FROM (SELECT usr, xact_finish AS active_at FROM action_circulation
      UNION ALL
      SELECT usr, request_time FROM action_hold_request)
WHERE usr IS NOT NULL AND active_at IS NOT NULL
