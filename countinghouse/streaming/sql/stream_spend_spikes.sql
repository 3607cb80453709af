SELECT * FROM $spending_spikes
