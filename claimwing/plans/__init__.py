"""Pipeline stages from raw records to the value report. Each stage reads from and writes to a workspace."""
