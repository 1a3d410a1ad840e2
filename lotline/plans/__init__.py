"""End-to-end jobs that process their inputs and commit the results to an output directory."""
