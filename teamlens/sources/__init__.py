"""Reading raw extracts and publishing or reloading outputs."""
