"""Readers and writers: mail files, the stored message table, node and edge exports."""
