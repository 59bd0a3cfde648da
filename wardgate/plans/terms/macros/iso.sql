-- The ISO text of a time.
strftime($1, '%Y-%m-%dT%H:%M:%S') || if(epoch_us($1) % 1000000 = 0, '', strftime($1, '.%f')) || '+00:00'
