SELECT * FROM requests JOIN title_owners USING (normal_title)
