-- A stored time in UTC, whatever the connection's zone.
make_timestamp(epoch_us($1))
