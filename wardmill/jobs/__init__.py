"""File-based batch jobs. Each job validates its sources before writing any output."""
