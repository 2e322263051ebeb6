"""Board growth and decline trends by year, state, software and operator."""
