"""Readers and writers: input tables, the topic, the landing area, the warehouse and databases."""
