"""The jobs that move data through the layers: landing area, bronze, staging, silver and gold."""
