"""Model evaluation. Inputs have a `model` column, a `p_delay` score and the binary (0/1) label."""
