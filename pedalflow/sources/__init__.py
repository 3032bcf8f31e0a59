"""Readers and writers: tables, topics (folders or Kafka), text and CSV folders."""
