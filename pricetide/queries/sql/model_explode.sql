SELECT * FROM message_multipliers
