-- uses: clean_panel
SELECT * FROM clean_panel WHERE role = 'history'
