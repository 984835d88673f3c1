-- uses: clean_rows
SELECT mon.row_id AS mon_row_id, mob.row_id AS mob_row_id, chave_negocio,
       (mob.delivered_on - mon.delivered_on)::INTEGER AS days_apart,
       if(mon.arrival_no > mob.arrival_no, 'MON', 'MOB') AS winning_feed
FROM clean_rows mon JOIN clean_rows mob USING (chave_negocio)
WHERE mon.feed = 'MON' AND mob.feed = 'MOB' AND abs(days_apart) <= 28
