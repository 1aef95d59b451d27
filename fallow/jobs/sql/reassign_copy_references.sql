SELECT * REPLACE (if(creator IN (FROM targets), 1, creator) AS creator,
                  if(editor IN (FROM targets), 1, editor) AS editor)
FROM asset_copy
