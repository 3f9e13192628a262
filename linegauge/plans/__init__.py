"""Restartable batch jobs that read and write the data lake layers."""
