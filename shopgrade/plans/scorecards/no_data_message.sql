-- The answer to a filtered marketing request whose slice has no ad spend.
'Marketing data not found for the selected filters. No conclusions needed from this tree. Conclude ignoring this tree'
