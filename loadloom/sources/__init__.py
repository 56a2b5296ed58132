"""Reading and writing: tables, delivered files, stored pages and responses, and the stores."""
