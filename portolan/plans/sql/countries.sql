SELECT id, code, country FROM {countries}
