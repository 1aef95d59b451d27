SELECT * REPLACE (if(requestor IN (FROM targets), 1, requestor) AS requestor,
                  if(fulfillment_staff IN (FROM targets), 1, fulfillment_staff) AS fulfillment_staff,
                  if(canceled_by IN (FROM targets), 1, canceled_by) AS canceled_by)
FROM action_hold_request ANTI JOIN targets ON usr = user_id
