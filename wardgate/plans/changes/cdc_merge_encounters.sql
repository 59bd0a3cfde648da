SELECT * FROM encounter_replica
