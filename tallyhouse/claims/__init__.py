"""Insurance claims: reserves, the examiners who set them and their supporting worksheets."""
