SELECT id, patron, if(patron IN (FROM targets), NULL, notes) AS notes
FROM linked_record WHERE source_table = 'action_curbside'
