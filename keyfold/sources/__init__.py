"""Readers: captured topic files, Kafka, JDBC and a user-defined source."""
