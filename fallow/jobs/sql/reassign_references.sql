SELECT source_table, id,
       if(source_table = 'vandelay_session_tracker' AND usr IN (FROM targets), 1, usr) AS usr,
       if(source_table NOT IN (FROM named_tables) AND owner IN (FROM targets), 1, owner) AS owner,
       if(creator IN (FROM targets), 1, creator) AS creator,
       if(editor IN (FROM targets), 1, editor) AS editor,
       if(selector IN (FROM targets), 1, selector) AS selector,
       if(allocator IN (FROM targets), 1, allocator) AS allocator,
       if(closed_by IN (FROM targets), 1, closed_by) AS closed_by,
       if(staff IN (FROM targets), 1, staff) AS staff,
       if(notify_staff IN (FROM targets), 1, notify_staff) AS notify_staff,
       if(context_user IN (FROM targets), 1, context_user) AS context_user,
       if(collector IN (FROM targets), 1, collector) AS collector,
       if(runner IN (FROM targets), 1, runner) AS runner
FROM linked_record
