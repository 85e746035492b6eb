SELECT quarter, CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
                     THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q
FROM (SELECT quarter FROM demo UNION SELECT quarter FROM drug UNION SELECT quarter FROM reac UNION SELECT quarter FROM outc
      UNION SELECT quarter FROM rpsr UNION SELECT quarter FROM ther UNION SELECT quarter FROM indi)
