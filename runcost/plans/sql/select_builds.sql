SELECT build FROM folders
