coalesce(CASE lower(t.side) WHEN 'buy' THEN {{naira_value}} WHEN 'sell' THEN -{{naira_value}} END, 0)
