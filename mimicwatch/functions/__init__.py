"""Column expressions for hostnames, timestamps, JSON, binary fields, similarity and X.509."""
