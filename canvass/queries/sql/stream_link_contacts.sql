SELECT * FROM link_for_training
