SELECT id, code, city, state FROM {cities}
