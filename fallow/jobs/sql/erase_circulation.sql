SELECT * REPLACE (if(circ_staff IN (FROM targets), 1, circ_staff) AS circ_staff,
                  if(checkin_staff IN (FROM targets), 1, checkin_staff) AS checkin_staff)
FROM action_circulation ANTI JOIN targets ON usr = user_id
